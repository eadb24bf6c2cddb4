"""DataFrame operators: the Avro codec, risk decoding and joins, transit state, routes and ridership."""
