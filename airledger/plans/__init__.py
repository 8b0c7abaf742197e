"""Ready-made pipelines over the input tables. Each is a function of a session and a data folder.

Those that publish something also take an `output` location, and return what they read back from it. Without one they
write to scratch space, which is released when the process ends.
"""
