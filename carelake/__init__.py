"""carelake: Spark jobs that turn a national healthcare-provider registry into reporting tables.

The library reads a provider release, a specialty code list, a ZIP-to-county
crosswalk and a county list; stages and cleans them; assigns every ZIP its
primary county; and publishes a provider directory plus summaries by state,
county and specialty, ranked reports, column profiles and data-quality tests.
Every step is a function from DataFrames to DataFrames, so Catalyst plans the
whole chain and pushes filters and column pruning down to the scans.
"""

__version__ = "0.1.0"
