"""The three flows: models (DataFrame in, DataFrame out), jobs that write
lake tables, and runners that take a folder of source tables.

* ``orders``   - curated customers and orders, gold views, reconciliation
* ``ratings``  - bronze, silver and gold rating tables
* ``currency`` - rate payloads, the rate dimension, USD conversion
* ``sales``    - landed files to staging, fact table and day export
* ``extras``   - schema evolution, table bootstrap and the export view

Each flow has a sibling ``*_sql`` module with expected-result SQL (DuckDB dialect)
that states what its queries return; the tests compare against it.
"""
