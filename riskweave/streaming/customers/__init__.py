"""Jobs that process customer documents from the change log."""
