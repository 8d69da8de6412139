"""Query plans: functions of (spark, data_dir) that read a data folder and
return a result DataFrame.  Each composes the operators of one job."""
