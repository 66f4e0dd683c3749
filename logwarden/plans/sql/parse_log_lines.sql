{{parsed_requests}}
