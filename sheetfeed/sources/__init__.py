"""Sources: the landing folder, workbooks, CSV exports, the archive and the configuration tables."""
