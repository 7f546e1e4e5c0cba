SELECT as_of_utc AS t FROM extract_meta
