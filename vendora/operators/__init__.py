"""DataFrame -> DataFrame transformations, chained with ``DataFrame.transform``."""
