"""Generic DataFrame transformations with no dependency on the warehouse."""
