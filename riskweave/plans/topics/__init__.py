"""Topic monitoring reports: traffic, offset gaps, delays and consumer progress."""
