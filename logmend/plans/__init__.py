"""Named jobs: each takes a Spark session and a data folder and returns a
DataFrame built from the operators."""
