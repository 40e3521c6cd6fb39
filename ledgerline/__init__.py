"""ledgerline: a Spark-native sales warehouse.

Raw CRM and ERP extracts land in a bronze layer, are cleansed into a silver
layer and modelled into a gold star schema (customer, product and date
dimensions around a sales fact table).  Every step is a plain
``DataFrame -> DataFrame`` function built from Spark SQL built-ins, so Catalyst
plans the whole chain and pushes filters and column pruning down to the scans.

Subpackages:

* ``functions`` - column expressions for the cleansing rules.
* ``operators`` - reusable table operators (deduplication, version intervals,
  dense keys, lookups, data-quality checks).
* ``sources``   - typed feed readers, CSV ingestion and atomic table publishing.
* ``plans``     - the silver, gold, report and pipeline jobs composed from them.
* ``streaming`` - Structured Streaming versions of the incremental loads.
"""

__version__ = "0.1.0"
