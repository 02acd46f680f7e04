"""Writers of the lake's tables and result folders."""
