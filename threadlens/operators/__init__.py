"""DataFrame-to-DataFrame steps that chain with ``df.transform``."""
