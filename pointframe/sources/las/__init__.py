"""Parallel reading and writing of LAS 1.0 to 1.4 in point formats 0 to 10.

``headers`` builds a table with one row per file, ``reader`` decodes those files into points, and
``writer`` and ``copier`` write new files. All of them handle any number of files of any size at once.
"""
