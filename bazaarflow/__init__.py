"""bazaarflow: an online shop's CSV exports turned into analytics tables on Spark.

Raw (bronze) tables keep the exports as text with cleaned headers; typed
(silver) tables parse and validate them; reporting (gold) tables form a star
schema with a sales fact, dimensions and report views. Every step is a
DataFrame operator or a Spark job over whole tables.
"""

__version__ = "0.1.0"
