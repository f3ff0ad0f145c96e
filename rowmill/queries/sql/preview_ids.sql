-- The ids of the 20 lowest rows.
SELECT row_number() OVER (ORDER BY id)::INT AS place, id FROM loaded_rows QUALIFY place <= 20
