"""Football roster analytics: market value drivers, player archetypes and undervalued players."""
