SELECT skill, _parent_row_id FROM skills
