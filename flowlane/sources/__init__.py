"""Reading and writing flow tables, catalogs and model bundles."""
