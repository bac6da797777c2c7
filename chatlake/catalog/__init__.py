"""Data lake catalog: folder tree, inventory, sizes and incomplete runs."""
