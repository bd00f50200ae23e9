-- Search lines per user, the user being the second comma-separated field.
SELECT coalesce(string_split(line, ',')[2], '') AS user_name, count(*) AS lines
FROM upload_lines
WHERE starts_with(file_name, 'searches/') AND line <> ''
  AND line <> 'bounced_at,user_name,ts,device_id,flavor,check_in,num_people,city_name,city_id,num_rooms,check_out'
GROUP BY 1
