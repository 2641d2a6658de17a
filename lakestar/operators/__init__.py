"""DataFrame -> DataFrame operators of the arrivals star schema."""
