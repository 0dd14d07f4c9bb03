"""Customer, customer history and sorted-set tables rebuilt from the change log and the export."""
