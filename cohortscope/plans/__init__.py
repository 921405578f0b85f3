"""Jobs: each takes a SparkSession and a catalogue folder and returns the
DataFrame of one catalogue task, with the parameters a user would pick."""
