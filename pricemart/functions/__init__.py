"""Column expressions that use only Spark's built-in functions, so they run entirely in the JVM."""

from pyspark.sql import Column

ColumnOrName = Column | str
