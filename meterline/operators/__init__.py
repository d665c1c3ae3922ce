"""DataFrame transformations.

Parameters named ``raw`` take raw records (``layout.RAW``). Parameters named ``accepted`` take
accepted records (``layout.ACCEPTED``), from either storage or ``records.accepted_records(raw)``.
"""
