"""Table locations, fixed schemas, whole-or-nothing layers and landing files."""
