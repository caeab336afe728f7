"""DataFrame-to-DataFrame jobs shared by batch and streaming plans."""
