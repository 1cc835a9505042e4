"""marketforge: production-economics and commodity-market analytics on Spark.

The package turns landed catalog, price, candle and order-book tables into
daily recipe profitability, liquidity screens, market statistics and kept
histories.  Every transformation is a plain ``DataFrame -> DataFrame``
function built from Spark's own operators, so Catalyst plans the whole job.

Layout:

* ``functions``  -- column expressions shared by the operators
* ``operators``  -- the transformations, grouped by domain
* ``sources``    -- readers for landed feeds and the stored history tables
* ``plans``      -- whole jobs that take a session and a data folder
* ``streaming``  -- Structured Streaming versions of the capture jobs
"""

__version__ = "0.1.0"
