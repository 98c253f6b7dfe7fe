"""Jobs of (spark, root): each reads the tables under ``root`` and returns a lazy DataFrame.

``casting`` cleans and converts, ``quality`` validates and profiles,
``snapshots`` writes typed tables and refreshes, ``delivery`` works on
archive-delivered tables, ``racing`` answers race questions, and ``models``
trains and scores the two models.
"""
