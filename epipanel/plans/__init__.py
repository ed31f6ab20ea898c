"""Reports, chart datasets and panel analytics as DataFrame transformations."""
