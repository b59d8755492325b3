"""Plans: the star-schema build, reports, audits, raw-file loading and merges.

Functions here take and return DataFrames; :mod:`ledgerloom.jobs` wires them to
the extract folder and the warehouse.
"""
