"""Finance reports: aging, vintages and cash collections."""
