"""Jobs: each takes a Spark session and the folder holding the input tables and returns the result
DataFrame; stateful jobs also write their state and metric tables to a run folder."""
