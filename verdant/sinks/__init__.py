"""Writers for the hot store, the archive and the catalog."""
