"""Jobs: operators composed with their sources and sinks.

Every public job here takes ``(spark, folder)``, reads the named tables of
that folder and returns a DataFrame.  Jobs that write put their output under
a fresh folder of the session's shared working folder.
"""
