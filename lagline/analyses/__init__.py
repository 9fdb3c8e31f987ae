"""Reports built on the staged feeds and outbreak-recall matches."""
