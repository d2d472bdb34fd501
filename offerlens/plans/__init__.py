"""Jobs: each ``run_<name>(spark, folder)`` reads the tables of a data folder
and returns one report as a lazy DataFrame (jobs that write first write to a
new run folder under the shared scratch root, then return what was written).
``*_SQL`` constants state the same results in plain SQL for the tests."""
