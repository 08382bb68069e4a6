SELECT received_at::DATE AS day,
       list_sort(list((epoch_us(received_at) - epoch_us(ts)) / 1000000)) AS delays
FROM messages GROUP BY ALL
