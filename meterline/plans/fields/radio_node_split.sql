SELECT cdr_id, calling_cell_id, enodeb, cell_id FROM typed
