"""postfold: Spark jobs that turn captured business-directory pages into a keyed company table.

The package reads pages that were already fetched (listing tables, folder pages of a
postcode browser, postcode directory exports) and never touches the network. Every step is
a DataFrame -> DataFrame function; the jobs in :mod:`postfold.plans` compose them.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
