${build_silver}
