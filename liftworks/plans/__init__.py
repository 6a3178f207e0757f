"""Jobs that compose operators into pipelines from raw sources to output tables.

Each job writes its tables by name under the given output directory, where they can be read with
`sources.tables.read_mart`.
"""
