"""DataFrame-to-DataFrame operators of the seismic, panel and post jobs."""

from tremora.operators import attribution, dimension, panel, posts, seismic, validation

__all__ = ["attribution", "dimension", "panel", "posts", "seismic", "validation"]
