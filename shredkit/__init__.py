"""shredkit: turn nested JSON documents into flat relational tables with Spark.

Read plain or type-tagged JSON lines, validate and count them, discover their shape and
split every nested object and list into a child table linked to its parent by the root
key and list positions (or by deterministic surrogate ids).  Everything is expressed
with Spark's DataFrame API and built-in functions over the VARIANT type.
"""

__version__ = "0.1.0"
