"""sluice: whole-source ingestion on Spark.

Discover every table of a source (a folder tree of files, a relational
database, a document-store export or any user-defined lister/reader pair),
read each one with Spark's readers, publish it atomically as a catalog table
and report one outcome per table.  Everything is expressed with DataFrames so
that Catalyst plans the work and executors do it.
"""

__all__ = ["workspace"]
