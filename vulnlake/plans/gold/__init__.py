"""Jobs that build the star schema, standalone or as the last stage of the pipeline."""
