"""costbook: investment-record processing on Spark.

The package turns broker and exchange exports into clean, keyed tables and the
reports built on them:

* ``functions``  column expressions that clean number, date and symbol text;
* ``sources``    readers for raw exports and landed provider payloads, and the
                 sinks that merge results into stored tables;
* ``operators``  DataFrame -> DataFrame building blocks: ledger classification,
                 the running cost-basis scan, holdings and period reports;
* ``plans``      named end-to-end jobs over a folder of tables;
* ``streaming``  Structured Streaming forms of the trade and quote loads.

Every operator is lazy and declarative; nothing is collected to the driver.

Python functions that run inside tasks travel with the job, so executors need
pandas and numpy but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
