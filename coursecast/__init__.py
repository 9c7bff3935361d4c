"""Catalogue demand and revenue analytics on Spark.

From raw exports of an online learning platform (purchases, courses, instructors,
learners) the package profiles data quality, builds one summary row per course and
per category, computes distribution and correlation statistics, engineers features,
trains and compares regression models with Spark MLlib, and scores whole tables of
proposed courses with demand, revenue, launch-risk and pricing advice.

Sub-packages:

* ``sources``   - typed table loading, ingestion to Parquet, spreadsheet workbooks.
* ``functions`` - reusable ``Column`` expressions (bands, rounding, white space).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - whole jobs that read a table folder and return a result.
* ``streaming`` - Structured Streaming versions of the purchase and proposal jobs.
"""

__version__ = "0.1.0"
