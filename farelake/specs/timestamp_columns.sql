'^tpep_.*_datetime$'
