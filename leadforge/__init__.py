"""leadforge: Spark jobs for CRM contact ingestion, lead reporting and settlement estimation.

The package is organised by the role each piece plays in a Spark job:

* ``leadforge.sources``   reading landed API pages, property catalogs, CSV files and tables,
                          and the sinks that create, evolve and append to them;
* ``leadforge.functions`` Column -> Column helpers (casts, instants, channel rules, ratios);
* ``leadforge.operators`` DataFrame -> DataFrame building blocks (latest version per key,
                          dimension joins, time slices, duplicate groups, regression moments);
* ``leadforge.plans``     the end-to-end jobs: contact cleaning, lead reports, ingest audits,
                          loads and the settlement estimator;
* ``leadforge.streaming`` Structured Streaming versions of the landing-page jobs.
"""

__version__ = "0.1.0"
