"""Models fitted on fleet data: risk labels, driving styles, engine behaviour and faults."""
