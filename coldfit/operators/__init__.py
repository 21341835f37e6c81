"""Generic DataFrame operators for wide numeric tables, independent of the materials domain."""
