SELECT
    system_id,
    hour,
    total_rentals,
    time_index,
    if(time_index < train_size, 'train', 'test') AS split
FROM ${indexed_history}
