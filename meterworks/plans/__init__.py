"""Jobs over the named tables of one folder.

Every function here takes a session and the folder holding the tables
(`<base>/<name>.parquet`) and returns a DataFrame; jobs that write results
put them below the session's checkpoint folder unless given a location.
"""
