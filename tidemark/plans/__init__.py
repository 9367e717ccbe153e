"""The jobs: one function per job taking ``(spark, tables_folder)`` and returning a DataFrame.

``readings`` and ``exports`` cover sensor readings, ``lines`` typed text lines,
``actions`` browses and clicks, ``logins`` sign-in attempts, ``tags`` the
'#'-split table function, ``topics`` message topics and ``live`` the jobs on
the stream engine's own clocks.
"""
