from boxreel.cli import main

main()
