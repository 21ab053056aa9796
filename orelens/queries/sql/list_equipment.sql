SELECT equipment_id, area FROM equipment_metadata
