"""tabulark: census-style data wrangling, train/test profiling, feature encoding
and binary-classifier comparison, written as Spark DataFrame / SQL / ML jobs.

Every public function takes and returns DataFrames (or fitted Spark ML models)
and leaves the physical plan to Catalyst; nothing is collected to the driver
except model-sized state such as the levels of a factor.
"""

__version__ = "0.1.0"
