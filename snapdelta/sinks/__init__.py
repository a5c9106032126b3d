"""Writers: the snapshot store, dimension tables and exported reports."""
