"""Matricula: a PySpark warehouse for the spreadsheet exports of university admissions offices.

Exports move through four layers: ``stg`` (raw text, one row per key), ``ods`` (cleaned and typed),
``dds`` (dimensions and versioned facts) and ``mart`` (views and reports). There are two feeds,
``bak`` for bachelor and ``mag`` for master admissions.
"""

__version__ = "0.1.0"
