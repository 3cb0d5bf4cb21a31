"""shopstar: a sales data mart and social-post extraction on Spark.

The package turns raw order-export rows into a checked star schema
(calendar and product dimensions, a line fact and an order fact), moves
tables through CSV and database exchanges, and extracts structured posts
from captured HTML search pages.  Every step is a ``DataFrame -> DataFrame``
function so Catalyst plans the whole job; only sinks and checks run actions.

Sub-packages:

* ``sources``   -- table, workbook, CSV and JDBC readers and writers
* ``functions`` -- column-level helpers (rounding, dates, HTML, text)
* ``operators`` -- relational building blocks (conform, facts, checks, ...)
* ``plans``     -- end-to-end jobs that read a folder of input tables
* ``streaming`` -- Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
