"""Input tables, raw feed splitting, typed loaders and sinks."""
