"""Continuous refresh of all layers as trip files land."""
