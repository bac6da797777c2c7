"""Writers, scratch storage and tables with atomic batch commits."""
