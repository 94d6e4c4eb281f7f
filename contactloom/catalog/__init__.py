"""Browse, analyse and update the catalogs of registered tables and saved queries."""
