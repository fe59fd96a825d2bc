"""The explanation loop and the jobs over the smart-home tables, one function of
(spark, folder) per query."""
