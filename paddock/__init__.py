"""paddock: a PySpark library for motor-racing data.

It loads a timing-and-results feed (circuits, races, teams, drivers,
results, pit stops, lap times, qualifying) into typed Parquet tables with
lineage columns, joins them into a race-results table, ranks drivers and
teams per season, and answers the reports and analyses a racing data team
runs over those tables: filters, joins, summaries, SQL views, lap and pit
analytics, data-quality checks, live (streaming) boards, graph scores,
sketches and simple models.

Everything runs as Spark DataFrame / SQL plans; Python only composes them.
"""

__version__ = "0.1.0"
